FROM {{bronze_attendance}}
