-- The result of `queries.url_verdicts` in DuckDB SQL, by comparing every page with every rule.
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), tails AS (
    SELECT page_id, if(contains(url, '://'), substr(url, strpos(url, '://') + 3), '') AS tail
    FROM pages
), urls AS (
    SELECT page_id,
           translate(regexp_extract(tail, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(tail, '^[^/?#]*([^?#]*)', 1) AS path
    FROM tails
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
       coalesce(rules.verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
