"""DataFrame transformations parameterized by columns, domains and budgets."""
