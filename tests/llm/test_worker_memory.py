import pyarrow as pa

from ordersift.llm.documents import map_slices, returning_memory
from tests.comparison import collect_sorted
from tests.llm.corpora import documents


def test_map_slices_shares_system_allocator_with_numpy(spark):
    def get_allocator_name(batch: pa.RecordBatch) -> list:
        return [[pa.default_memory_pool().backend_name]]

    result = map_slices(documents(spark, {1: "a"}), get_allocator_name, "name string")
    assert collect_sorted(result) == [("system",)]


def test_restores_original_allocator_for_subsequent_tasks():
    original_backend = pa.default_memory_pool().backend_name
    with returning_memory():
        array = pa.array(range(1000))
    assert pa.default_memory_pool().backend_name == original_backend
    assert array.to_pylist() == list(range(1000))
