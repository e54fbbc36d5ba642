SELECT
    cell.key AS column_name,
    if(cell.type = 'VARCHAR', json_extract_string(cell.value, '$'), NULL) AS text_value,
    if(cell.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), cell.value, NULL)::DOUBLE AS number_value,
    if(cell.type = 'ARRAY', json_extract_string(cell.value, '$[*]'), NULL) AS list_value,
    count(*) AS frequency
FROM (SELECT * REPLACE (round(budget) AS budget, round(revenue) AS revenue) FROM build_movies) AS movie,
    json_each(to_json(movie)) AS cell
GROUP BY cell.key, cell.type, cell.value
