-- Every code-list row with the count of its code within its list.
SELECT list_name, code, name, grp, count(*) OVER (PARTITION BY list_name, code) AS n_in_list
FROM code_lists
