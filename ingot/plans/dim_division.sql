-- with: cleansed_divisions
SELECT division_id, division_name FROM cleansed_divisions
