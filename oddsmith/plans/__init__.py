"""Pipelines and jobs for the crowdfunding study, which apply the operators to campaign records."""
