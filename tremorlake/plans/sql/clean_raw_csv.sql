WITH raw AS {{csv_records}}
FROM {{cleaning_rules}}
