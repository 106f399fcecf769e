"""The review-log jobs: staging, lifecycles, reports and checks."""
