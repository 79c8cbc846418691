SELECT id AS note_id, diagnosis,
       CASE WHEN diagnosis IS NULL THEN NULL WHEN strpos(diagnosis, '|') = 0 THEN diagnosis
            ELSE substr(diagnosis, 1, strpos(diagnosis, '|') - 1) END AS disease,
       CASE WHEN strpos(diagnosis, '|') = 0 THEN NULL ELSE split_part(diagnosis, '|', 2) END AS code
FROM doctor_notes
