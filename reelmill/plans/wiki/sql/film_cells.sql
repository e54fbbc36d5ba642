-- The cells of film records, each with its standard field and its place among that field's spellings.
WITH spellings (standard_field, keys) AS (
    VALUES
        ('Writer(s)', ['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by']),
        ('Country', ['Country of origin']),
        ('Director', ['Directed by']),
        ('Distributor', ['Distributed by']),
        ('Editor(s)', ['Edited by']),
        ('Running time', ['Length']),
        ('Release date', ['Released', 'Release Date', 'Original release']),
        ('Composer(s)', ['Theme music composer', 'Music by']),
        ('Producer(s)', ['Producer', 'Produced by']),
        ('Production company(s)', ['Productioncompany ', 'Productioncompanies ']),
        ('alt_titles', [
            'Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn', 'Japanese',
            'Literally', 'Mandarin', 'McCune–Reischauer', 'Original title', 'Polish', 'Revised Romanization',
            'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish'
        ])
)
SELECT
    cell.*,
    coalesce(standard_field, field) AS merged_field,
    standard_field IS NOT DISTINCT FROM 'alt_titles' AS is_alternate_title,
    row_number() OVER (
        PARTITION BY scrape, record_no, coalesce(standard_field, field) ORDER BY list_position(keys, field) NULLS LAST
    ) AS place
FROM page_cells AS cell
JOIN page_verdicts USING (scrape, record_no)
LEFT JOIN spellings ON list_contains(keys, field)
WHERE verdict = 'admitted'
