-- The shift list, unchanged.
FROM shifts
