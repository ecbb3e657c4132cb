"""Sign-up bonus eligibility, point grants, settlement and performance reporting."""
