"""Load plans: the tables built from landed exports, their transformation rules, and load execution."""
