WITH raw AS {{raw_catalogue}}
FROM {{cleaning_rules}}
