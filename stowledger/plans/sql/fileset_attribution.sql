-- Each fileset's owner, group and import time.
SELECT fileset.id AS fileset_id, owner_id, owner.omename AS username, owner.firstname, owner.lastname, group_id,
       (SELECT name FROM experimentergroup WHERE experimentergroup.id = group_id) AS group_name,
       (SELECT time FROM audit_event WHERE audit_event.id = creation_id) AS imported_at
FROM fileset
LEFT JOIN experimenter owner ON owner.id = owner_id
