"""Jobs: reports, tags, profiles and case studies built from the operators."""
