-- An expression: the category of `mag`.
CASE
    WHEN mag >= 7 THEN 'Destructive'
    WHEN mag >= 6 THEN 'Strong'
    WHEN mag >= 4.5 THEN 'Moderate'
    ELSE 'Minor'
END
