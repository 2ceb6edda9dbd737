-- with: cleansed_categories
SELECT category_id, category_name FROM cleansed_categories
