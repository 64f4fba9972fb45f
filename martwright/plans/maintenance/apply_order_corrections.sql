SELECT now.*,
       CASE WHEN was.order_id IS NULL THEN 'inserted'
            WHEN now = was THEN 'unchanged'
            ELSE 'updated' END AS change
FROM corrected_lines now LEFT JOIN mart_order_detail was ON now.order_id = was.order_id
