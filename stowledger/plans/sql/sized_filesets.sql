-- Each fileset's attribution and bytes.
-- uses: fileset_attribution, file_members
SELECT fileset_attribution.*, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM fileset_attribution
LEFT JOIN file_members USING (fileset_id)
GROUP BY ALL
