SELECT patron_id, last_name, first_name, home_property, enrolled_on
FROM patron
WHERE last_name NOT LIKE 'Refused%' AND last_name NOT LIKE 'Unknown%'
