-- An expression: the country that ends `place`, or the whole place.
coalesce(nullif(regexp_extract(place, ',[\s\v\x85\p{Z}]*([^,]+)$', 1), ''), place)
