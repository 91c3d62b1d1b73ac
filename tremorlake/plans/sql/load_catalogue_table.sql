FROM {{cleaned_catalogue}}
