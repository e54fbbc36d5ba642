-- Each film's starting row and usable updates. The one of age 1 decides.
SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, update_no DESC) AS age
FROM typed_exports
WHERE id IS NOT NULL
    AND if(line_no IS NULL, adult IN ('True', 'False'), line_no IN (SELECT min(line_no) FROM clean_catalog GROUP BY id))
