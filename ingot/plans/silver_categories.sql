-- with: cleansed_categories
SELECT category_id, category_name, description
FROM cleansed_categories
