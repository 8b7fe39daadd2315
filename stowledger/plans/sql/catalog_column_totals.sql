-- Rows, nulls and distinct values of every catalog column.
WITH tables(table_name, counts) AS (
    SELECT 'fileset', to_json(one)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM fileset) one
    UNION ALL SELECT 'filesetentry', to_json(one)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM filesetentry) one
    UNION ALL SELECT 'originalfile', to_json(one)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM originalfile) one
    UNION ALL SELECT 'image', to_json(one)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM image) one
    UNION ALL SELECT 'datasetimagelink', to_json(one)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM datasetimagelink) one
    UNION ALL SELECT 'dataset', to_json(one)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM dataset) one
    UNION ALL SELECT 'projectdatasetlink', to_json(one)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM projectdatasetlink) one
    UNION ALL SELECT 'project', to_json(one)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM project) one
    UNION ALL SELECT 'experimenter', to_json(one)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM experimenter) one
    UNION ALL SELECT 'experimentergroup', to_json(one)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM experimentergroup) one
    UNION ALL SELECT 'audit_event', to_json(one)
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM audit_event) one
)
SELECT table_name, key AS column_name, value[0]::BIGINT AS row_count,
       value[0]::BIGINT - value[1]::BIGINT AS null_count, value[2]::BIGINT AS distinct_count
FROM tables, json_each(counts)
