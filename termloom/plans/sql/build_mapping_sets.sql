SELECT * FROM {{mappings}}
