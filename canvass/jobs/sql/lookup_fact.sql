SELECT call_id, f.*
FROM report_calls c JOIN stored_facts f ON c.precinct = f.precinct AND c.ts = f.ts
WHERE report = 'fact'
