WITH members AS (
    SELECT * FROM clean_catalog JOIN catalog_identity_clusters USING (line_no)
), winners AS (
    SELECT cluster_line_no, rating
    FROM latest_ratings
    JOIN (SELECT DISTINCT id, cluster_line_no FROM members) ON id = movie_id
    QUALIFY row_number() OVER (PARTITION BY cluster_line_no, user_id ORDER BY epoch_seconds DESC, line_no DESC) = 1
), masters AS (
    SELECT
        cluster_line_no,
        coalesce(list_sort(list(DISTINCT id) FILTER (id IS NOT NULL)), []) AS film_ids,
        arg_min(title, line_no) FILTER (title != '') AS title,
        arg_min(release_date, line_no) FILTER (release_date IS NOT NULL) AS release_date,
        arg_min(budget, line_no) FILTER (budget != 0) AS budget,
        arg_min(revenue, line_no) FILTER (revenue != 0) AS revenue,
        arg_min(runtime, line_no) FILTER (runtime != 0) AS runtime
    FROM members
    GROUP BY cluster_line_no
)
SELECT masters.*, count(rating) AS rater_count, avg(rating) AS mean_rating
FROM masters
LEFT JOIN winners USING (cluster_line_no)
GROUP BY ALL
