-- The film columns for every page and catalog record, of any delivery, that are a true match.
SELECT
    page.scrape, page.record_no, film.line_no, film.update_no,
    imdb_id, film.id AS kaggle_id, film.title, original_title, tagline, belongs_to_collection,
    url AS wikipedia_url, imdb_link,
    if(film.runtime = 0, page.running_time, film.runtime) AS runtime,
    if(film.budget = 0, page.budget, film.budget) AS budget,
    if(film.revenue = 0, page.box_office, film.revenue) AS revenue,
    film.release_date, popularity, vote_average, vote_count, genres, original_language, overview, spoken_languages,
    country, film.production_companies, production_countries, distributor, producers, director, starring,
    cinematography, editors, writers, composers, based_on
FROM typed_pages AS page
JOIN typed_exports AS film USING (imdb_id)
WHERE adult = 'False' AND (page.release_date > DATE '1996-01-01' AND film.release_date < DATE '1965-01-01') IS NOT TRUE
