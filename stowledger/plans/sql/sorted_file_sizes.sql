-- All known sizes of each extension, ascending.
-- uses: file_extensions
SELECT extension, list(size ORDER BY size) AS sizes FROM file_extensions WHERE size >= 0 GROUP BY extension
