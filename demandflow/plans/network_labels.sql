-- Each search term with its pattern and report label.
SELECT term, lower(term) AS pattern, CASE WHEN term = '' THEN 'Biscuit' ELSE upper(term) END AS label
FROM networks
