SELECT universe, symbol, min(added_on) AS added_on
FROM universe_members
WHERE added_on <= DATE '2024-12-31'
  AND (removed_on IS NULL OR removed_on > DATE '2024-12-31')
GROUP BY universe, symbol
