-- The machine list, unchanged.
FROM machines
