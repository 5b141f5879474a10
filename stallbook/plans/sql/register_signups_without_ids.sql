-- New customer ids are free to choose, so they are left out.
SELECT signup_id, outcome, if(outcome = 'accepted', COLUMNS(['email', 'addresses', 'phones']), NULL) AS "\0"
FROM (${signup_outcomes})
