"""Credit-risk analytics over the dimensional model and the loan delivery history."""
