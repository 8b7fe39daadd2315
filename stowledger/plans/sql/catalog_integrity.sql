-- Null, dangling and repeated rows per foreign key.
WITH ids(target, id) AS (
    SELECT 'experimenter', id FROM experimenter
    UNION ALL SELECT 'experimentergroup', id FROM experimentergroup
    UNION ALL SELECT 'audit_event', id FROM audit_event
    UNION ALL SELECT 'fileset', id FROM fileset
    UNION ALL SELECT 'originalfile', id FROM originalfile
    UNION ALL SELECT 'image', id FROM image
    UNION ALL SELECT 'dataset', id FROM dataset
    UNION ALL SELECT 'project', id FROM project
), foreign_keys(table_name, column_name, target) AS (
    VALUES ('fileset', 'owner_id', 'experimenter'), ('fileset', 'group_id', 'experimentergroup'),
           ('fileset', 'creation_id', 'audit_event'), ('filesetentry', 'fileset', 'fileset'),
           ('filesetentry', 'originalfile', 'originalfile'), ('image', 'fileset', 'fileset'),
           ('datasetimagelink', 'parent', 'dataset'), ('datasetimagelink', 'child', 'image'),
           ('projectdatasetlink', 'parent', 'project'), ('projectdatasetlink', 'child', 'dataset')
), whole_rows(table_name, content) AS (
    SELECT 'fileset', to_json(one) FROM fileset one
    UNION ALL SELECT 'filesetentry', to_json(one) FROM filesetentry one
    UNION ALL SELECT 'image', to_json(one) FROM image one
    UNION ALL SELECT 'datasetimagelink', to_json(one) FROM datasetimagelink one
    UNION ALL SELECT 'projectdatasetlink', to_json(one) FROM projectdatasetlink one
)
SELECT table_name, column_name, count(content) AS row_count, count(content) - count(value) AS null_rows,
       count(value) FILTER (id IS NULL) AS dangling_rows, count(DISTINCT value) FILTER (id IS NULL) AS dangling_values,
       count(content) - count(DISTINCT content) AS repeated_rows
FROM (SELECT *, (content ->> column_name)::BIGINT AS value
      FROM foreign_keys LEFT JOIN whole_rows USING (table_name)) named
LEFT JOIN ids ON ids.target = named.target AND id = value
GROUP BY ALL
