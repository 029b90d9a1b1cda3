-- Report-cycle codes of the primary, election and annual groups.
SELECT DISTINCT code, grp FROM code_lists
WHERE list_name = 'report_cycles' AND grp IN ('PRIMARY', 'ELECTION', 'ANNUAL')
