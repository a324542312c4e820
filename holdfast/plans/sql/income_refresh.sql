SELECT zip_code,
       coalesce(c.median_income, i.median_income) AS median_income,
       coalesce(c.mean_income, i.mean_income) AS mean_income,
       CASE WHEN i.zip_code IS NULL THEN 'inserted'
            WHEN coalesce(c.median_income, i.median_income) IS DISTINCT FROM i.median_income
              OR coalesce(c.mean_income, i.mean_income) IS DISTINCT FROM i.mean_income THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM income i FULL JOIN census_figures c USING (zip_code)
