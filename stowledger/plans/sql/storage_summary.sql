-- The number of filesets and their bytes.
-- uses: sized_filesets
SELECT *, format('{:,}', total_bytes) AS total_bytes_text,
       round_even(total_bytes::DECIMAL(19, 0) * 0.000000001, 3)::DECIMAL(19, 3)::VARCHAR AS total_gb
FROM (SELECT count(*) AS filesets, coalesce(sum(total_bytes), 0)::BIGINT AS total_bytes FROM sized_filesets)
