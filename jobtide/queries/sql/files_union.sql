-- with posting_cells
SELECT * FROM posting_cells
