"""Table operators: lazy DataFrame functions from raw tables to marts, reports and checks."""
