-- Entries and exactly counted distinct files per group and import year, per group and in total.
SELECT ['group_year', 'group', 'total'][1 + grouping(group_id) + grouping(year(time))] AS level,
       group_id, year(time) AS import_year, count(*) AS entries, count(DISTINCT file.id) AS distinct_files
FROM filesetentry entry
JOIN fileset origin ON origin.id = entry.fileset
JOIN originalfile file ON file.id = entry.originalfile
LEFT JOIN audit_event ON audit_event.id = creation_id
GROUP BY ROLLUP (group_id, year(time))
