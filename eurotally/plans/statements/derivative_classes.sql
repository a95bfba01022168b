-- The derivative classes, their tokens and their multipliers.
SELECT *
FROM (VALUES ('futures', 'Futures', 1), ('options', 'Options', 100), ('cfd', 'CFD', 1))
     AS classes(asset_class, token, multiplier)
