-- The exact number of entries of every client directory.
SELECT regexp_extract(clientpath, '(?s)^.*[/\\]') AS directory, count(*) AS entries
FROM filesetentry
WHERE directory <> ''
GROUP BY directory
