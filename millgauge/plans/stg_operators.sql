-- The operator list, unchanged.
FROM operators
