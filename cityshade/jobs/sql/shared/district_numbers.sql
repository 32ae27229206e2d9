-- The 20 districts.
SELECT printf('750%02d', number) AS arrondissement, number
FROM range(1, 21) AS numbers(number)
