SELECT *
FROM ratings
WHERE user_id IS NOT NULL
    AND movie_id IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND epoch_seconds BETWEEN 1 AND 4102444799
