-- The standard classes other than unburned, each from `low` up to but not including `high`.
SELECT code::TINYINT AS code, name, low, high
FROM (VALUES (-2, 'enhanced_regrowth_high', -500, -251),
             (-1, 'enhanced_regrowth_low', -250, -101),
             (1, 'low', 100, 269),
             (2, 'moderate_low', 270, 439),
             (3, 'moderate_high', 440, 659),
             (4, 'high', 660, 1300)) AS ranges(code, name, low, high)
