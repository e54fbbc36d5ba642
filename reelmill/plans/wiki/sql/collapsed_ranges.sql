SELECT record_no, field, value_text, collapsed FROM money_steps WHERE collapsed != value_text
