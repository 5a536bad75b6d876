(SELECT {{cleaned_columns}} FROM {{parsed_messages}})
