WITH live AS (SELECT * FROM members WHERE terminated = 0 AND tree_hi > 0),
s AS (SELECT a.member_id, CAST(coalesce(sum(d.personal_sales), 0) AS DECIMAL(18,2)) AS computed,
        any_value(a.downline_sales) AS stored
      FROM live a LEFT JOIN live d ON d.tree_pos BETWEEN a.tree_lo AND a.tree_hi AND d.member_id <> a.member_id
      GROUP BY a.member_id)
SELECT member_id, computed, stored, coalesce(stored <> computed, true) AS differs FROM s
