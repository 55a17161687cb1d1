"""The shop's reports, charts, audits and models, as functions from tables to DataFrames."""
