WITH states AS (
    SELECT *, if(adult = 'True', 'absent', to_json((title, budget, revenue, runtime))::VARCHAR) AS state
    FROM catalog_versions
    QUALIFY age = min(age) OVER (PARTITION BY id, exported_at)
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY age DESC)
), runs AS (
    SELECT *, lead(exported_at) OVER (PARTITION BY id ORDER BY age DESC) AS valid_to FROM changes
)
SELECT
    id,
    row_number() OVER (PARTITION BY id ORDER BY age DESC) AS version_no,
    title, budget, revenue, runtime,
    exported_at AS valid_from,
    valid_to
FROM runs
WHERE state != 'absent'
