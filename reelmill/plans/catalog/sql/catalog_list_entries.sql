WITH cells AS (
    UNPIVOT (SELECT * FROM clean_catalog)
    ON belongs_to_collection, genres, production_companies, production_countries, spoken_languages
    INTO NAME list_name VALUE cell
), entries AS (
    SELECT line_no, list_name, generate_subscripts(found, 1)::INTEGER AS entry_no, unnest(found) AS entry
    FROM (SELECT *, regexp_extract_all(cell, '\{[^{}]*\}') AS found FROM cells)
)
SELECT
    line_no,
    list_name,
    entry_no,
    coalesce(
        regexp_extract_all(entry, $$'id': (\d+)$$, 1)[1],
        regexp_extract_all(entry, $$'iso_3166_1': '([^']*)'$$, 1)[1],
        regexp_extract_all(entry, $$'iso_639_1': '([^']*)'$$, 1)[1]
    ) AS code,
    regexp_extract_all(regexp_extract(entry, $$(?s)'name': (.*)$$, 1), $$^('[^']*'|"[^"]*")$$)[1][2:-2] AS name
FROM entries
