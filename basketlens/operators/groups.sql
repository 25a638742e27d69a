SELECT * FROM grp
