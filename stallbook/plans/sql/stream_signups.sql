SELECT signup_id, outcome, if(outcome = 'accepted', email, NULL) AS email, if(outcome = 'accepted', dni, NULL) AS dni
FROM (${signup_outcomes})
