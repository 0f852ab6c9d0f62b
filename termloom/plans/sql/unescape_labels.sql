SELECT * FROM {{decoded}}
