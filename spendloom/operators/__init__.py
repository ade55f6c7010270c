"""DataFrame transformations used by loads, reports and audits."""
