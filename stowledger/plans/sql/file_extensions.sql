-- Each stored file with its size and extension.
SELECT id AS originalfile_id, size,
       translate(regexp_extract(coalesce(name, ''), '\.([^.]*)$', 1),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS extension
FROM originalfile
