SELECT property, make_date(year, month, day) AS gamingday,
       CAST(sum(other_drop + other_drop_adj) AS DECIMAL(38,2)) AS tablempl
FROM table_shift GROUP BY 1, 2
