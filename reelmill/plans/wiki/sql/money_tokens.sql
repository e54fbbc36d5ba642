SELECT record_no, field, value_text, token, is_word_form FROM money_steps
