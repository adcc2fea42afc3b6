-- Every operator row with the name of the home shift.
SELECT o.*, (SELECT shift_name FROM shifts WHERE shift_id = o.shift_id) AS shift_name
FROM operators o
