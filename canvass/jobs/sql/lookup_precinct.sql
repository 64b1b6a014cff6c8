SELECT call_id, p.*
FROM report_calls c JOIN stored_precincts p ON c.precinct = p.precinct
WHERE report = 'precinct'
