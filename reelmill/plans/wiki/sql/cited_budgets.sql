SELECT record_no, collapsed, uncited FROM money_steps WHERE uncited != collapsed
