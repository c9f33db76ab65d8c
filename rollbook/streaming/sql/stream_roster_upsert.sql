FROM {{dim_students}}
