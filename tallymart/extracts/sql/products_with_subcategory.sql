SELECT product_id, item.name, sub.name AS subcategory
FROM product item JOIN code_list sub ON kind = 'product_subcategory' AND code_id = product_subcategory_id
