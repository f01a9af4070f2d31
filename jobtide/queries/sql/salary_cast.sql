-- with normalised
SELECT folder_id, file_name,
       max(cell) FILTER (field = 'min_salary') AS min_salary_text,
       max(cell) FILTER (field = 'max_salary') AS max_salary_text,
       (max(number) FILTER (field = 'min_salary'))::FLOAT AS min_salary,
       (max(number) FILTER (field = 'max_salary'))::FLOAT AS max_salary
FROM typed_cells
WHERE file_name GLOB '*.csv'
GROUP BY folder_id, file_name, line_no
